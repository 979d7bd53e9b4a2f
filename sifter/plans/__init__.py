"""The retail configuration: entity specifications, batch runs, reports and named queries."""
