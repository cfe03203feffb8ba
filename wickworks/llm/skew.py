"""Salted lookup join that keeps partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wickworks.llm.scratch import get_shuffle_partitions


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` table of any size that has one row per join key.

    Rows are salted with a hash of the ``salt_by`` column to distribute each key across all partitions. Lookup rows
    are replicated only for the salts in use, so a key that occurs once is not replicated. ``df`` is read twice.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = (
        salted_df.select(*join_keys, "salt")
        .distinct()
        .join(lookup.hint("merge"), list(join_keys))
    )
    return salted_df.join(salted_lookup.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )
