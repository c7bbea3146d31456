"""Merging commute modes whose labels are only spelled differently.

The benefit rules know commute modes by id, so a second spelling of a label gives
its employees another bonus or another distance limit than their colleagues have.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from perkflow.config import BenefitsPolicy
from perkflow.functions import rules
from perkflow.operators import geo
from perkflow.sources import lake


@F.pandas_udf(StringType())
def spelling_key(labels: pd.Series) -> pd.Series:
    """The label without white space, letter case and the choice between composed and combining accents."""
    return labels.map(lambda s: unicodedata.normalize("NFC", "".join(s.split()).lower()), na_action="ignore")


def merged_modes(modes: DataFrame) -> DataFrame:
    """``id, name, new_id, new_name`` per commute mode: the smallest id of its spellings, and that id's label.

    A missing label is a mode of its own. ``modes`` is the table of labels, so the groups are small.
    """
    keyed = modes.select("id", "name", spelling_key("name").alias("_key"))
    first = keyed.groupBy("_key").agg(F.min(F.struct("id", "name")).alias("_first"))
    return (keyed.join(first.withColumnRenamed("_key", "_same"), F.col("_key").eqNullSafe(F.col("_same")))
            .select("id", "name", F.col("_first.id").alias("new_id"), F.col("_first.name").alias("new_name")))


def merge_commute_spellings(employees: DataFrame, modes: DataFrame, geocodes: DataFrame, routes: DataFrame, root: str,
                            policy: BenefitsPolicy = BenefitsPolicy()) -> DataFrame:
    """Write the merged ``movement_means`` and ``employees`` under ``root``; returns the employees whose mode changes.

    ``employees`` and ``modes`` must be stored elsewhere or as lake tables. Merging the result again changes nobody.
    """
    spark = employees.sparkSession
    lake.overwrite(merged_modes(modes), f"{root}/merged_spellings")
    merged = lake.read(spark, f"{root}/merged_spellings")
    renamed = merged.where("id <> new_id")
    new_ids = renamed.select(F.col("id").alias("id_movement_means"), "new_id")
    moved = employees.join(new_ids, "id_movement_means", "left").withColumn("id_movement_means", F.coalesce("new_id", "id_movement_means"))
    lake.overwrite(merged.where("id = new_id").select("id", "name"), f"{root}/movement_means")
    lake.overwrite(moved.select(*employees.columns), f"{root}/employees")

    changed = employees.join(renamed, employees["id_movement_means"] == renamed["id"])
    km = geo.address_km(changed, geocodes, routes, policy.office_address)
    income, distance = F.col("income"), F.col("km")
    return changed.join(km, "address", "left").select(
        "id_employee", F.col("name").alias("old_label"), F.col("new_name").alias("new_label"),
        rules.commute_bonus(income, F.col("id"), policy).alias("old_bonus"),
        rules.commute_bonus(income, F.col("new_id"), policy).alias("new_bonus"),
        rules.commute_anomaly(F.col("id"), distance, policy).alias("old_anomaly"),
        rules.commute_anomaly(F.col("new_id"), distance, policy).alias("new_anomaly"))
