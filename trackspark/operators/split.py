"""Track numbering and the seeded split of whole tracks into train, validation and test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.operators.ranking import running_counts

DEFAULT_SEED = 1337
SPLIT_NAMES = ("train", "val", "test")


def track_index(storm_keys: DataFrame, key: str = "sid", name: str = "track_idx") -> DataFrame:
    """Dense 0-based number of each distinct key, in binary string order."""
    keys = storm_keys.select(key).distinct().withColumn("_one", F.lit(1))
    return running_counts(keys, [], [key], "_one").select(key, F.col("below").alias(name))


def split_by_track(storm_keys: DataFrame, seed: int = DEFAULT_SEED, train: float = 0.7,
                   val: float = 0.15, key: str = "sid") -> DataFrame:
    """Assigns each distinct key to 'train', 'val' or 'test'.

    Keys are ordered by the MD5 of ``'<seed>:<key>'`` (then the key); the first int(train * n)
    are train, the next int(val * n) val, the rest test. Fails when train would be empty, as it
    is without any key.
    """
    keys = storm_keys.select(key).distinct().withColumn("_one", F.lit(1))
    keys = keys.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))))
    ranked = running_counts(keys, [], ["_h", key], "_one")
    first = ranked.select("n").first()
    n = first["n"] if first else 0
    n_train, n_val = int(train * n), int(val * n)
    if n_train == 0:
        raise ValueError(f"the train split is empty: {n} tracks have labelled rows")
    name = (F.when(F.col("below") < n_train, F.lit("train"))
            .when(F.col("below") < n_train + n_val, F.lit("val")).otherwise(F.lit("test")))
    return ranked.select(key, name.alias("split"))
