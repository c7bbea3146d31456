"""Label dimensions built from sheet rows, and label-to-id encoding.

Sheet rows carry ``row_no``, their position in the workbook. Spark has no row
order, so every id that depends on order is derived from ``row_no``.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Workbook headers of the HR sheet and the column each one becomes.
HR_HEADERS = {
    "ID salarié": "id_employee",
    "Nom": "last_name",
    "Prénom": "first_name",
    "Date de naissance": "birth_date",
    "BU": "bu",
    "Date d'embauche": "hire_date",
    "Salaire brut": "income",
    "Type de contrat": "contract_type",
    "Nombre de jours de CP": "vacation_days",
    "Adresse du domicile": "address",
    "Moyen de déplacement": "movement_means",
}

# Workbook headers of the sport sheet.
SPORT_HEADERS = {
    "ID salarié": "id_employee",
    "Pratique d'un sport": "sport",
}

# The three HR columns that become dimensions, with the id column replacing
# each label in ``employees`` and the stored table name.
HR_DIMENSIONS = (
    ("bu", "id_bu", "business_units"),
    ("movement_means", "id_movement_means", "movement_means"),
    ("contract_type", "id_contract_type", "contract_types"),
)


def plain_header(header: str) -> str:
    """A header in lower case without accents, each space or apostrophe an underscore."""
    letters = unicodedata.normalize("NFD", header.lower())
    return re.sub("[ '’]", "_", "".join(c for c in letters if not unicodedata.combining(c)))


def rename_headers(rows: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename workbook headers, spelled as in the workbook or plainly, to column names; others keep their name."""
    names = {plain_header(header): column for header, column in mapping.items()}
    return rows.withColumnsRenamed({c: names[plain_header(c)] for c in rows.columns if plain_header(c) in names})


def as_id_name(dim: DataFrame) -> DataFrame:
    """A numbered dimension with exactly the stored columns ``id int, name string``."""
    return dim.select(F.col("id").cast("int"), F.col("name").cast("string"))


def label_first_rows(rows: DataFrame, column: str, keep_null: bool = True) -> DataFrame:
    """Distinct values of ``column`` with the first ``row_no`` holding each and their row count.

    Values compare exactly. With ``keep_null`` the null value is an entry of its
    own; otherwise null rows are left out. One partial aggregation, so a label
    held by most rows costs no more than any other.
    """
    src = rows if keep_null else rows.where(F.col(column).isNotNull())
    return (src.groupBy(F.col(column).alias("name"))
            .agg(F.min("row_no").alias("first_row"), F.count(F.lit(1)).alias("n_rows")))


def number_by_first_row(entries: DataFrame) -> DataFrame:
    """Ids 1, 2, ... in order of ``first_row`` (no ties, as each row holds one label).

    The window has no partition key, but it runs over distinct labels only,
    never over sheet rows.
    """
    w = Window.orderBy("first_row")
    return entries.select(F.row_number().over(w).cast("int").alias("id"), "name", "first_row")


def label_dimension(rows: DataFrame, column: str, keep_null: bool = True) -> DataFrame:
    """``id, name, first_row`` of one label column."""
    return number_by_first_row(label_first_rows(rows, column, keep_null))


def sport_dimension(sport_sheet: DataFrame) -> DataFrame:
    """Sports: distinct non-null labels of the sport sheet, numbered by first row."""
    return label_dimension(sport_sheet, "sport", keep_null=False)


def encode_label(rows: DataFrame, dim: DataFrame, column: str, id_column: str) -> DataFrame:
    """Replace ``column`` by the id of its label; null matches the null entry.

    With a stored dimension Spark knows how small it is and broadcasts it, so a
    label held by most rows needs no shuffle.
    """
    d = dim.select(F.col("name").alias("_label"), F.col("id").alias(id_column))
    joined = rows.join(d, rows[column].eqNullSafe(d["_label"]), "left")
    return joined.drop(column, "_label")


def encode_hr_labels(hr_rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap the business unit, commute mode and contract labels for their ids."""
    out = hr_rows
    for column, id_column, _ in HR_DIMENSIONS:
        out = encode_label(out, dims[column], column, id_column)
    return out


def fill_missing_sport(sport_sheet: DataFrame, sports: DataFrame) -> DataFrame:
    """Each sport sheet row with the id of its label, 0 when the label is null."""
    d = sports.select(F.col("name").alias("_label"), F.col("id").alias("_sid"))
    joined = sport_sheet.join(d, sport_sheet["sport"] == d["_label"], "left")
    return joined.select(
        "row_no", "id_employee",
        F.when(F.col("sport").isNull(), F.lit(0)).otherwise(F.col("_sid")).cast("int").alias("id_sport"),
    )


def attach_declared_sport(hr_rows: DataFrame, declared: DataFrame) -> DataFrame:
    """Left join of HR rows to sport declarations on ``id_employee``, null matching null.

    One row per matching pair; an HR row without declaration keeps a null
    ``sport_row_no`` and ``id_sport``.
    """
    s = declared.select(F.col("row_no").alias("sport_row_no"), F.col("id_employee").alias("_sid"),
                        F.col("id_sport"))
    return hr_rows.join(s, hr_rows["id_employee"].eqNullSafe(s["_sid"]), "left").drop("_sid")


def append_manual_rows(rows: DataFrame, extra: DataFrame) -> DataFrame:
    """Add ``extra`` rows after the last sheet row, numbered in their given order.

    ``extra`` carries the sheet columns except ``row_no`` plus ``_order``
    (its position, from 0). Only the maximum ``row_no`` is brought to the
    driver, as one number.
    """
    last = rows.agg(F.max("row_no")).first()[0] or 0
    numbered = extra.withColumn("row_no", F.lit(last) + F.col("_order") + 1).drop("_order")
    return rows.unionByName(numbered.select(*rows.columns))

