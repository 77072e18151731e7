"""Length buckets with the least padding, and token-budget batches inside them.

Texts of a batch are padded to the width of their bucket. Dynamic programming
over the histogram of all lengths picks the bucket widths that pad least; the
histogram is the only thing that reaches the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierkit.llm.numbering import number_within
from tierkit.session import checkpoint_root


def optimal_widths(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Up to ``buckets`` widths for ascending distinct ``lengths``, with the least total padding.

    With f the least cost of the lengths before i, putting lengths i to j in
    one bucket costs f(i) + lengths[j] * (texts from i to j). For growing j that
    is a query of the lowest of a set of lines, so each bucket takes one sweep.
    """
    n = len(lengths)
    if n == 0:
        return []
    total = [0]
    for c in counts:
        total.append(total[-1] + c)
    cost = [0] + [lengths[j] * total[j + 1] for j in range(n)]
    cuts = [[0] * (n + 1)]
    for _ in range(1, min(buckets, n)):
        lines: list[tuple[int, int, int]] = []
        head, fresh, cut = 0, [0] * (n + 1), [0] * (n + 1)
        for j in range(n):
            slope, rise = -total[j], cost[j]
            while len(lines) - head >= 2:
                (s1, r1, _), (s2, r2, _) = lines[-2], lines[-1]
                if (rise - r1) * (s1 - s2) <= (r2 - r1) * (s1 - slope):
                    lines.pop()
                else:
                    break
            lines.append((slope, rise, j))
            x = lengths[j]
            while len(lines) - head >= 2 and \
                    lines[head + 1][0] * x + lines[head + 1][1] <= lines[head][0] * x + lines[head][1]:
                head += 1
            fresh[j + 1] = lines[head][0] * x + lines[head][1] + x * total[j + 1]
            cut[j + 1] = lines[head][2]
        cost = fresh
        cuts.append(cut)
    widths, end = [], n
    for cut in reversed(cuts):
        if end:
            widths.append(lengths[end - 1])
            end = cut[end]
    return widths[::-1]


def count_tokens(text: Column) -> Column:
    """The number of white-space separated tokens of a text; none for null."""
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(t.split()) if t else 0 for t in texts], dtype="int64")

    return counted(text.cast("binary"))


def pack(docs: DataFrame, buckets: int, budget: int, key: str = "doc_id", text: str = "text",
         tokens: Column | None = None) -> DataFrame:
    """Every text's bucket and batch: key, n_tokens, bucket, width, batch, place.

    A batch holds as many texts as fit ``budget`` tokens at the bucket's width,
    one at least, so a text longer than the budget travels alone or beside its
    like and is never cut. Only the last batch of a bucket may hold fewer.
    Empty and null texts have no tokens and make a bucket of width 0 at most.
    Repeated rows are packed as often as they occur.
    """
    checkpoint_root(docs.sparkSession)
    lengths = docs.select(F.col(key), (count_tokens(F.col(text)) if tokens is None else tokens)
                          .cast("long").alias("n_tokens")).checkpoint()
    histogram = lengths.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    widths = optimal_widths([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    if not widths:
        return lengths.selectExpr(f"`{key}`", "n_tokens", "0 AS bucket", "0L AS width", "0L AS batch", "0L AS place")
    edges = F.array(*[F.lit(w).cast("long") for w in widths])
    bucket = F.size(F.filter(edges, lambda w: w < F.col("n_tokens")))
    placed = number_within(lengths.withColumn("bucket", bucket), "bucket", "_at")
    width = F.element_at(edges, F.col("bucket") + 1)
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(width, F.lit(1)))).cast("long")
    return placed.select(key, "n_tokens", "bucket", width.alias("width"),
                         F.floor(F.col("_at") / room).alias("batch"), (F.col("_at") % room).alias("place"))


def padding(widths: Sequence[int], lengths: Sequence[int], counts: Sequence[int]) -> int:
    """Tokens of padding when each length goes to the narrowest of ``widths`` that holds it."""
    return sum(c * (widths[bisect_left(widths, n)] - n) for n, c in zip(lengths, counts))
