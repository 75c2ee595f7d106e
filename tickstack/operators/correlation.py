"""Pairwise correlation of daily returns between symbols.

Symbols are hashed into ``blocks``. Each return is copied to every pair of blocks
that contains its symbol's block, so one group holds the returns of the symbols of
two blocks over all dates: days x (2 x symbols / blocks) values, bounded by the
calendar and the universe, never by the data volume. Inside a group NumPy computes,
for every symbol pair spanning the two blocks, the sums over dates where both have a
return (count, sums, squares, cross products) as masked matrix products, and from
them the Pearson correlation. No per-date pair rows are formed and every pair is
computed in exactly one group, so there is one shuffle and no second aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "symbol_a string, symbol_b string, days int, corr double"


def return_correlations(returns: DataFrame, min_days: int = 10, block_symbols: int = 100) -> DataFrame:
    """``symbol_a < symbol_b`` pairs with at least ``min_days`` common dates with a
    non-NULL return: ``days`` and the Pearson ``corr`` (NULL if either side is
    constant). ``returns`` has ``symbol``, ``date`` and ``ret``.

    There are as many blocks as it takes to have about ``block_symbols`` symbols in each,
    so more symbols make more groups, not larger ones. The per-group function is defined
    here so it is shipped to executors by value."""
    returns = returns.checkpoint()
    blocks = -(-returns.select("symbol").distinct().count() // block_symbols) or 1

    def pair_stats(group: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(group["_lo"].iloc[0]), int(group["_hi"].iloc[0])
        wide = group.pivot_table(index="date", columns="symbol", values="ret", aggfunc="first")
        symbols = np.array(wide.columns, dtype=object)
        block_of = group.drop_duplicates("symbol").set_index("symbol")["_block"].reindex(symbols).to_numpy()
        x = wide.to_numpy(dtype=float)
        mask = ~np.isnan(x)
        x0 = np.where(mask, x, 0.0)
        m = mask.astype(float)
        n = m.T @ m
        sa = x0.T @ m
        saa = (x0 * x0).T @ m
        sab = x0.T @ x0
        ia, ib = np.triu_indices(len(symbols), k=1)
        # Each pair belongs to the group of its two blocks; keep only this group's pairs.
        own = np.minimum(block_of[ia], block_of[ib]) == lo
        own &= np.maximum(block_of[ia], block_of[ib]) == hi
        ia, ib = ia[own], ib[own]
        count = n[ia, ib]
        keep = count >= min_days
        ia, ib, count = ia[keep], ib[keep], count[keep]
        a_sum, b_sum = sa[ia, ib], sa[ib, ia]
        var_a = count * saa[ia, ib] - a_sum * a_sum
        var_b = count * saa[ib, ia] - b_sum * b_sum
        cov = count * sab[ia, ib] - a_sum * b_sum
        # A constant side leaves only rounding noise in its variance.
        flat = (var_a <= 1e-12 * count * saa[ia, ib]) | (var_b <= 1e-12 * count * saa[ib, ia])
        with np.errstate(invalid="ignore", divide="ignore"):
            corr = np.where(flat, np.nan, cov / np.sqrt(np.where(flat, 1.0, var_a * var_b)))
        first, second = symbols[ia], symbols[ib]
        swap = first > second
        return pd.DataFrame({
            "symbol_a": np.where(swap, second, first), "symbol_b": np.where(swap, first, second),
            "days": count.astype("int32"), "corr": pd.array(np.where(np.isnan(corr), None, corr), dtype="Float64"),
        })

    rets = returns.filter(F.col("ret").isNotNull()).select(
        "symbol", "date", "ret", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).alias("_block"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    copies = rets.select("*", other).select(
        "symbol", "date", "ret", "_block",
        F.least("_block", "_other").alias("_lo"), F.greatest("_block", "_other").alias("_hi"))
    return copies.groupBy("_lo", "_hi").applyInPandas(pair_stats, PAIR_SCHEMA)
