"""What a changed data-quality rule would do to the shops' figures, before it goes live."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions.rules import Rule
from sifter.operators.metrics import global_rank
from sifter.operators.quality import FAILED
from sifter.operators.relational import spread_out
from sifter.plans.entities import check_entity
from sifter.plans.retail import RetailRun

MONEY = "decimal(22,2)"
_CHANGED = "changed: "


def preview_rule_change(run: RetailRun, changed: Callable[[Column], list[Rule]]) -> DataFrame:
    """Sales, revenue and revenue rank of each shop under today's rules and under changed ones.

    ``changed`` gives, for a run clock, quarantine rules of sales; each replaces today's rule of its
    name or comes as a new one. Every delivered sale is typed and judged once, under both sets of
    rules, and each set keeps its own latest valid version. Shops without a sale under either are
    absent; without one under a single set they have zeros and no rank there. Nothing is stored.
    """
    spec = run.specs["transactions"]
    new_rules = changed(run.now)
    replaced = [rule.name for rule in new_rules]
    both = lambda now: [*spec.rules(now), *(replace(r, name=_CHANGED + r.name) for r in new_rules)]
    lookups = {name: run.silver(name) for name in spec.lookups}
    checked = check_entity(
        spread_out(run.bronze("transactions")), replace(spec, rules=both), run.now, lookups, run.max_broadcast_rows
    )

    valid_now = ~F.exists(FAILED, lambda name: ~name.startswith(_CHANGED))
    valid_new = ~F.exists(FAILED, lambda name: ~name.isin(replaced))
    version = F.struct("_commit", "_row_hash", "franchise_id", "total_price")
    sales = checked.groupBy(spec.key).agg(
        F.max(F.when(valid_now, version)).alias("now"), F.max(F.when(valid_new, version)).alias("new")
    )
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.col(s).alias("sale")) for s in ("now", "new")))
    sold = sales.select(F.inline(sides)).where("sale is not null").select("side", "sale.franchise_id", "sale.total_price")
    per_shop = sold.groupBy("franchise_id").agg(
        *(F.count_if(F.col("side") == s).alias(f"transactions_{s}") for s in ("now", "new")),
        *(F.sum(F.when(F.col("side") == s, F.col("total_price"))).cast(MONEY).alias(f"revenue_{s}") for s in ("now", "new")),
    )
    for s in ("now", "new"):
        per_shop = global_rank(per_shop, f"revenue_{s}", f"rank_{s}")
    some = lambda s, column: F.when(F.col(f"transactions_{s}") > 0, F.col(column)).alias(column)
    return per_shop.select(
        "franchise_id", "transactions_now", "transactions_new",
        *(F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("revenue_now", "revenue_new")),
        some("now", "rank_now"), some("new", "rank_new"),
    )


def accepting_payment(*methods: str) -> Callable[[Column], list[Rule]]:
    """The payment rule with other accepted methods."""
    return lambda now: [Rule("payment_method_valid", F.col("payment_method").isin(*methods))]
