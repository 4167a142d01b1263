"""DataFrame helpers shared by the text operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk.operators.partitioning import union_all
from steadyk.sources.workspace import write_temp_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def exclude_names(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    """Return the names that are not in ``excluded``, ignoring case."""
    return [name for name in names if name.lower() not in map(str.lower, excluded)]


def pack_columns(keep: Sequence[str]) -> Column:
    """Pack passthrough columns into the struct ``kept`` to avoid clashes with internal columns."""
    return F.struct(*map(named, keep)).alias("kept")


def unpack_columns(rows: DataFrame, *results: str | Column) -> DataFrame:
    """Select the columns packed by ``pack_columns``, then ``results``, which override by name."""
    names = exclude_names(
        rows.schema["kept"].dataType.names, rows.select(*results).columns
    )
    return rows.select(*(F.col("kept")[name].alias(name) for name in names), *results)


def pack_non_text_columns(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into the struct ``others``."""
    return pack_columns(exclude_names(docs.columns, ["text"])).alias("others")


def restore_columns(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from rows of ``text`` and ``pack_non_text_columns(docs)``."""
    return rows.select("others.*", "text").select(*map(named, docs.columns))


def bind(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Spark may inline a plain projection into the lambda that references it, re-evaluating it for
    every array element. Generator output is never inlined this way.
    """
    fields = (value.alias(name) for name, value in values.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def positions(count: Column) -> Column:
    """Return the array of indices in ``[0, count)``, which is empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false for null."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def approx_top_by_weight(rows: DataFrame, weight_col: str, max_rows: int) -> DataFrame:
    """Return approximately the top ``max_rows`` rows by ``weight_col``, never exceeding that limit.

    Rows must be distinct and weights positive. To avoid a sort, the cutoff comes from a log-scale
    histogram with 16 buckets per doubling. The boundary bucket is subdivided by row hash.
    """
    rows = write_temp_table(rows, "weights")
    selected = []
    for bucket_expr in (
        F.floor(16 * F.log2(weight_col)),
        F.pmod(F.xxhash64(*rows.columns), F.lit(4096)),
    ):
        for bucket, count in sorted(
            rows.groupBy(bucket_expr).count().collect(), reverse=True
        ):
            if count > max_rows:
                break
            max_rows -= count
        else:
            return union_all([*selected, rows])
        selected.append(rows.filter(bucket_expr > bucket))
        rows = rows.filter(bucket_expr == bucket)
    return union_all(selected)
