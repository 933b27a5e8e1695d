"""Declared shapes of every table, and a helper that fits a frame to one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "date": DateType(), "boolean": BooleanType(), "timestamp": TimestampType(),
}


def _schema(ddl: str) -> StructType:
    """A StructType from 'name type, ...' text; types are simple or decimal(p,s)."""
    fields = []
    for part in ddl.replace("decimal(10,2)", "decimal(10;2)").replace("decimal(3,2)", "decimal(3;2)").split(","):
        name, type_name = part.split()
        if type_name.startswith("decimal("):
            precision, scale = type_name[len("decimal("):-1].split(";")
            dtype: DataType = DecimalType(int(precision), int(scale))
        else:
            dtype = _TYPES[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


# Raw dump columns, all read as text.  Hyphenated spellings found in some dumps
# ('energy-kcal_100g', 'saturated-fat_100g') are accepted as aliases.
RAW_COLUMNS = [
    "code", "creator", "created_t", "last_modified_t", "product_name",
    "product_name_fr", "product_name_en", "quantity", "brands", "main_category",
    "countries", "ingredients_text", "nutriscore_grade", "nova_group",
    "environmental_score_grade", "energy_kcal_100g", "fat_100g",
    "saturated_fat_100g", "sugars_100g", "fiber_100g", "proteins_100g",
    "salt_100g", "sodium_100g",
]
RAW_ALIASES = {"energy_kcal_100g": "energy-kcal_100g", "saturated_fat_100g": "saturated-fat_100g"}
RAW_SCHEMA = _schema(", ".join(f"{c} string" for c in RAW_COLUMNS))

# The seven bounded nutrients, in silver column order.
NUTRIENTS = [
    "energy_kcal_100g", "fat_100g", "saturated_fat_100g", "sugars_100g",
    "salt_100g", "proteins_100g", "fiber_100g",
]

SILVER_SCHEMA = _schema(
    "code string, product_name string, brand_name string, category_code string, "
    "countries_multi string, last_modified_t bigint, nutriscore_grade string, "
    "nova_group int, environmental_score_grade string, energy_kcal_100g double, "
    "fat_100g double, saturated_fat_100g double, sugars_100g double, salt_100g double, "
    "proteins_100g double, fiber_100g double, sodium_100g double"
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

DIM_TIME_SCHEMA = _schema(
    "time_sk int, date date, year int, month int, day int, week int, iso_week string"
)
DIM_BRAND_SCHEMA = _schema("brand_sk bigint, brand_name string")
DIM_CATEGORY_SCHEMA = _schema(
    "category_sk bigint, category_code string, category_name_fr string, parent_category_sk bigint"
)
DIM_COUNTRY_SCHEMA = _schema(
    "country_sk bigint, country_code string, country_name_fr string"
)
DIM_PRODUCT_SCHEMA = _schema(
    "product_sk bigint, code string, product_name string, brand_sk bigint, "
    "primary_category_sk bigint, countries_multi string, effective_from date, "
    "effective_to date, is_current boolean"
)
_MONEY = ", ".join(f"{c} decimal(10,2)" for c in NUTRIENTS + ["sodium_100g"])
FACT_SCHEMA = _schema(
    f"fact_sk bigint, product_sk bigint, time_sk int, {_MONEY}, nutriscore_grade string, "
    "nova_group int, ecoscore_grade string, completeness_score decimal(3,2), "
    "quality_issues_json string"
)
RUN_LOG_SCHEMA = _schema(
    "log_id bigint, job_name string, step_name string, input_count bigint, "
    "output_count bigint, rejected_count bigint, timestamp timestamp"
)

LOAD_STEPS = [
    "1_SILVER_CLEANING", "2_DIM_TIME", "3_DIM_BRAND", "4_DIM_CATEGORY",
    "5_DIM_COUNTRY", "6_DIM_PRODUCT", "7_FACT_NUTRITION",
]


def conform(df: DataFrame, schema: StructType, aliases: dict[str, str] | None = None) -> DataFrame:
    """Fit ``df`` to ``schema`` by column name.

    Columns are taken by name (or by an alias), cast to the declared type, and
    declared columns the frame lacks become typed NULLs.  Extra columns are
    dropped.  Binding by name matters: a positional schema silently reads the
    wrong columns when a dump adds or reorders fields.
    """
    aliases = aliases or {}
    present = set(df.columns)
    out: list[Column] = []
    for field in schema.fields:
        name = field.name
        if name in present:
            src = F.col(f"`{name}`")
        elif aliases.get(name) in present:
            src = F.col(f"`{aliases[name]}`")
        else:
            out.append(F.lit(None).cast(field.dataType).alias(name))
            continue
        out.append(src.cast(field.dataType).alias(name))
    return df.select(*out)


def conform_raw(df: DataFrame, *more: str) -> DataFrame:
    """A raw dump as the 23 text columns, selected by name, and ``more`` text columns after them."""
    return conform(df, StructType([*RAW_SCHEMA, *(StructField(c, StringType(), True) for c in more)]), RAW_ALIASES)
