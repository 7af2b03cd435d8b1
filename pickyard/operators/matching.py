"""Matching order lines to stock lots under the six tier rules.

Rules, with keys from :func:`pickyard.functions.keys.with_match_keys` and
blank text keys matching nothing ("same qualifier" is NULL-safe equality of
``qual_n``):

====  ====  ===============================================  ==============
rule  tier  condition                                        same qualifier
====  ====  ===============================================  ==============
t1a   1     ``item_num`` equal                               required
t1b   1     ``item_str`` equal                               required
t2    2     ``sku_n`` equal                                  required
t2b   2     one side's ``sku_n`` equals the other's item     required
t3    3     ``sku_n`` equal                                  ignored
t4    4     ``item_str`` equal, or the t2b cross match       ignored
====  ====  ===============================================  ==============

Nothing here joins lines with lots row by row: a hot SKU would turn that into
millions of pairs. Lines and lots are first collapsed into *signatures*, the
distinct tuples of their keys (lots carry a count and their best lot), and
only signatures are joined. Rules that need the same qualifier join on the
qualifier too; rules that ignore it use qualifier-free signatures. Each lot
belongs to exactly one signature of each kind, so summing signature counts
gives exact distinct-lot counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickyard.functions import keys as K

FULL_SIG = ["sku_k", "item_k", "item_num", "qual_n"]
BASE_SIG = ["sku_k", "item_k"]
RULES = ["t1a", "t1b", "t2", "t2b", "t3", "t4"]


def with_tier_keys(df: DataFrame) -> DataFrame:
    """Add ``sku_k`` and ``item_k`` (blank as NULL), ``item_num``, ``qual_n``."""
    return (K.with_match_keys(df)
            .withColumn("sku_k", K.blank_to_null(F.col("sku_n")))
            .withColumn("item_k", K.blank_to_null(F.col("item_str"))))


def _prefixed(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def _null_safe(a: DataFrame, b: DataFrame, pairs):
    return reduce(lambda x, y: x & y, [a[l].eqNullSafe(b[r]) for l, r in pairs])


def _union_joins(left: DataFrame, right: DataFrame, conds: list, keys: list[str]) -> DataFrame:
    """Distinct (left key, right key) pairs meeting any condition; each
    condition is planned as its own equi-join, never as an OR join."""
    parts = [left.join(right, cond, "inner").select(*keys) for cond in conds]
    return reduce(lambda x, y: x.unionByName(y), parts).distinct()


def lot_signatures(lots: DataFrame, remaining_col: str = "remaining_qty") -> tuple[DataFrame, DataFrame]:
    """Full and qualifier-free signatures of lots with stock left: lot count
    and the lot a pick would take (most remaining, then smallest id)."""
    keyed = with_tier_keys(lots).filter(F.col(remaining_col) > 0)
    best = F.max(F.struct(F.col(remaining_col).alias("rem"),
                          (-F.col("receive_item_id")).alias("neg_id")))

    def agg(cols):
        return (keyed.groupBy(*cols)
                .agg(F.count("*").alias("n_lots"), best.alias("best"))
                .filter(F.col("sku_k").isNotNull() | F.col("item_k").isNotNull()))
    return agg(FULL_SIG), agg(BASE_SIG)


def line_signatures(lines: DataFrame) -> DataFrame:
    keyed = with_tier_keys(lines)
    return (keyed.select(*FULL_SIG).distinct()
            .filter(F.col("sku_k").isNotNull() | F.col("item_k").isNotNull()))


def signature_rule_pairs(line_sigs: DataFrame, lot_full: DataFrame,
                         lot_base: DataFrame) -> DataFrame:
    """Per (line signature, lot signature) the rules that hold; ``kind`` is
    'q' for same-qualifier rules over full signatures and 'b' for the
    qualifier-free rules over base signatures."""
    L = _prefixed(line_sigs, "l_", FULL_SIG)
    M = lot_full.select(*[F.col(c).alias("m_" + c) for c in FULL_SIG], "n_lots", "best")
    lkeys = ["l_" + c for c in FULL_SIG]
    mkeys = ["m_" + c for c in FULL_SIG]
    same_q = [("l_qual_n", "m_qual_n")]
    q_conds = [
        (L["l_item_num"] == M["m_item_num"]) & _null_safe(L, M, same_q),
        (L["l_item_k"] == M["m_item_k"]) & _null_safe(L, M, same_q),
        (L["l_sku_k"] == M["m_sku_k"]) & _null_safe(L, M, same_q),
        (L["l_sku_k"] == M["m_item_k"]) & _null_safe(L, M, same_q),
        (L["l_item_k"] == M["m_sku_k"]) & _null_safe(L, M, same_q),
    ]
    qp = _union_joins(L, M, q_conds, lkeys + mkeys + ["n_lots", "best"])
    cross = (F.col("l_sku_k") == F.col("m_item_k")) | (F.col("l_item_k") == F.col("m_sku_k"))
    qp = qp.select(
        *lkeys, "n_lots", "best", F.lit("q").alias("kind"),
        F.coalesce(F.col("l_item_num") == F.col("m_item_num"), F.lit(False)).alias("t1a"),
        F.coalesce(F.col("l_item_k") == F.col("m_item_k"), F.lit(False)).alias("t1b"),
        F.coalesce(F.col("l_sku_k") == F.col("m_sku_k"), F.lit(False)).alias("t2"),
        F.coalesce(cross, F.lit(False)).alias("t2b"),
        F.lit(False).alias("t3"), F.lit(False).alias("t4"))

    LB = _prefixed(line_sigs.select(*BASE_SIG).distinct(), "l_", BASE_SIG)
    MB = lot_base.select(*[F.col(c).alias("m_" + c) for c in BASE_SIG], "n_lots", "best")
    b_conds = [
        LB["l_sku_k"] == MB["m_sku_k"],
        LB["l_item_k"] == MB["m_item_k"],
        LB["l_sku_k"] == MB["m_item_k"],
        LB["l_item_k"] == MB["m_sku_k"],
    ]
    lb_keys = ["l_" + c for c in BASE_SIG]
    mb_keys = ["m_" + c for c in BASE_SIG]
    bp = _union_joins(LB, MB, b_conds, lb_keys + mb_keys + ["n_lots", "best"])
    bcross = (F.col("l_sku_k") == F.col("m_item_k")) | (F.col("l_item_k") == F.col("m_sku_k"))
    bp = bp.select(
        *lb_keys, "n_lots", "best", F.lit("b").alias("kind"),
        *[F.lit(False).alias(r) for r in ["t1a", "t1b", "t2", "t2b"]],
        F.coalesce(F.col("l_sku_k") == F.col("m_sku_k"), F.lit(False)).alias("t3"),
        F.coalesce((F.col("l_item_k") == F.col("m_item_k")) | bcross, F.lit(False)).alias("t4"))
    # Base pairs apply to every full line signature with that base.
    lfull = line_sigs.select(*[F.col(c).alias("f_" + c) for c in FULL_SIG])
    bp = bp.join(lfull, _null_safe(bp, lfull, [(k, "f_" + k[2:]) for k in lb_keys]), "inner").select(
        *[F.col("f_" + k[2:]).alias(k) for k in lkeys], "n_lots", "best", "kind", *RULES)
    return qp.select(*lkeys, "n_lots", "best", "kind", *RULES).unionByName(bp)


def signature_summary(line_sigs: DataFrame, lot_full: DataFrame, lot_base: DataFrame) -> DataFrame:
    """Per line signature: distinct-lot counts under each rule, per tier, the
    best tier, its lot count and the lot a pick would take at that tier."""
    pairs = signature_rule_pairs(line_sigs, lot_full, lot_base)
    lkeys = ["l_" + c for c in FULL_SIG]
    tier_of = {1: ["t1a", "t1b"], 2: ["t2", "t2b"], 3: ["t3"], 4: ["t4"]}
    aggs = [F.sum(F.when(F.col(r), F.col("n_lots")).otherwise(0)).alias(r) for r in RULES]
    for t, rules in tier_of.items():
        hit = reduce(lambda a, b: a | b, [F.col(r) for r in rules])
        aggs.append(F.sum(F.when(hit, F.col("n_lots")).otherwise(0)).alias(f"n_tier{t}"))
        aggs.append(F.max(F.when(hit, F.col("best"))).alias(f"best_tier{t}"))
    summary = pairs.groupBy(*lkeys).agg(*aggs)
    best_tier = (F.when(F.col("n_tier1") > 0, 1).when(F.col("n_tier2") > 0, 2)
                  .when(F.col("n_tier3") > 0, 3).when(F.col("n_tier4") > 0, 4))
    n_best = (F.when(F.col("n_tier1") > 0, F.col("n_tier1")).when(F.col("n_tier2") > 0, F.col("n_tier2"))
               .when(F.col("n_tier3") > 0, F.col("n_tier3")).otherwise(F.col("n_tier4")))
    best_lot = F.coalesce(F.col("best_tier1"), F.col("best_tier2"), F.col("best_tier3"),
                          F.col("best_tier4"))
    return summary.select(
        *[F.col(k).alias(k[2:]) for k in lkeys],
        *[F.col(r).cast("bigint").alias(r) for r in RULES],
        best_tier.alias("best_tier"), n_best.cast("bigint").alias("n_best"),
        (-best_lot["neg_id"]).alias("best_lot"), best_lot["rem"].alias("best_lot_remaining"))


def per_line_matches(lines: DataFrame, lots_with_remaining: DataFrame) -> DataFrame:
    """Lines with their rule counts, best tier and best lot, computed on
    signatures and joined back to the lines. Lines without a match get
    zero counts and NULL tier."""
    keyed = with_tier_keys(lines)
    line_sigs = line_signatures(lines)
    lot_full, lot_base = lot_signatures(lots_with_remaining)
    summary = signature_summary(line_sigs, lot_full, lot_base)
    s = _prefixed(summary, "s_", summary.columns)
    joined = keyed.join(s, _null_safe(keyed, s, [(c, "s_" + c) for c in FULL_SIG]), "left")
    out = joined.select(
        *keyed.columns,
        *[F.coalesce(F.col("s_" + r), F.lit(0)).cast("bigint").alias(r) for r in RULES],
        F.col("s_best_tier").cast("int").alias("best_tier"),
        F.coalesce(F.col("s_n_best"), F.lit(0)).cast("bigint").alias("n_best"),
        F.col("s_best_lot").alias("best_lot"),
        F.col("s_best_lot_remaining").alias("best_lot_remaining"))
    return out
