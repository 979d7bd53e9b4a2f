"""Change-log sources and the stored layer folders."""
