"""Join the words of texts to a table of terms, whatever the words' frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.session import materialize, run_dir

BROADCAST_TERMS = 200_000  # terms sent to every task at most, some 10 MB
SHARES = 32                # tasks that the rows of one term are dealt to at least


def join_terms(rows: DataFrame, terms: DataFrame, on: str, spread_by: str, how: str = "inner", stored: bool = False,
               broadcast_terms: int | None = None) -> DataFrame:
    """Join ``rows`` to ``terms``, which has one row for each value of ``on``.

    A common word stands in most texts, so a plain shuffle would send a large
    share of all rows to one task.  Up to ``broadcast_terms`` terms are sent to
    all tasks instead.  A larger table is copied ``SHARES`` times, and each row meets
    the copy that its ``spread_by`` (the text's key) hashes to; the table of terms is
    small beside the texts, and no word's rows meet in one task.  Both ways give
    the same rows.  Pass ``stored`` if ``terms`` is read from storage already.
    """
    if not stored:
        terms = materialize(terms, f"{run_dir(rows.sparkSession, 'terms')}/terms")
    if terms.count() <= (BROADCAST_TERMS if broadcast_terms is None else broadcast_terms):
        return rows.join(F.broadcast(terms), on, how)
    copies = terms.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64(spread_by), F.lit(SHARES)).cast("int")
    return rows.withColumn("_share", share).join(copies, [on, "_share"], how).drop("_share")
