"""Many-to-many joins, where a single key's output can be far larger than its input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pumpledger.session import get_shuffle_partitions


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 32
) -> DataFrame:
    """Inner join two DataFrames, salting skewed keys to spread their output across tasks.

    Each key's left rows are hashed into salt buckets of about ``rows_per_salt`` rows, and its right rows are
    replicated to every bucket. Adaptive query execution can't do this: it only sees input sizes, and would
    even coalesce the salted partitions again.
    """
    keys, num_partitions = list(keys), get_shuffle_partitions(left.sparkSession)
    salt_counts = (
        left.groupBy(keys)
        .agg(ceil(count("*") / rows_per_salt).alias("parts"))
        .where("parts > 1")
    )
    num_salts = coalesce("parts", lit(1))
    salted_left = left.join(salt_counts, keys, "left").withColumn(
        "part", pmod(xxhash64(*left.columns), num_salts)
    )
    replicated_right = right.join(salt_counts, keys, "left").withColumn(
        "part", explode(sequence(lit(0), num_salts - 1))
    )
    salted_left, replicated_right = (
        df.drop("parts").repartition(num_partitions, *keys, "part")
        for df in (salted_left, replicated_right)
    )
    return salted_left.join(replicated_right, [*keys, "part"]).drop("part")
