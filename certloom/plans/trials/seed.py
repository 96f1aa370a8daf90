"""Synthetic records for testing jobs and dashboards without real compliance data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, posexplode, when

from certloom.functions.cells import has_status, get_default_note
from certloom.functions.draws import random_uniform, random_choice, weighted_choice
from certloom.functions.text import string_array
from certloom.model import COMPLIANT, FIELDS, ON_ROADMAP, RECORD_KEYS, STATUSES
from certloom.operators.mapping import certification_names
from certloom.operators.snapshots import get_latest_records
from certloom.plans.quality.defaults import resolve_markets
from certloom.sinks.folders import OutputFolder
from certloom.sources.tables import read_table, read_tables

# Fictional values sampled to generate product lines.
VOCABULARY = {
    "product": (
        "Alder Vault",
        "Birch Relay",
        "Cedar Ledger",
        "Elm Gateway",
        "Hazel Search",
        "Larch Studio",
    ),
    "feature": ("N/A", "Audit Trail", "Bulk Export", "Shared Spaces"),
    "product_area": ("Billing", "Identity", "Storage"),
    "infrastructure": ("Public cloud", "Private cloud", "Self-hosted"),
}
QUARTERS = ("Q3FY26", "Q4FY26", "Q1FY27", "Q2FY27", "Q3FY27", "Q4FY27")


@dataclass(frozen=True)
class GeneratorConfig:
    """Sampling weights for each status, and the statuses that get a default note."""

    status_weights: Mapping[str, int]
    noted_statuses: tuple[str, ...]


REALISTIC_CONFIG = GeneratorConfig(
    {status: 2 if status == COMPLIANT else 1 for status in STATUSES},
    noted_statuses=STATUSES,
)
UNIFORM_CONFIG = GeneratorConfig(
    dict.fromkeys(STATUSES, 1), noted_statuses=(ON_ROADMAP,)
)


def seed_inventories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    uniform: bool = False,
) -> DataFrame:
    """Write synthetic versions of the current inventories, preserving only their keys and record counts.

    The output folder can be used as report input, giving a test environment real data volumes and skew.
    Compliant is twice as likely as each other status unless `uniform` is set.
    """
    records, mappings = read_tables(
        spark, data_dir, "inventory_records", "cert_mappings"
    )
    keys = get_latest_records(records).select(*RECORD_KEYS)
    synthetic_records = generate_records_for_keys(
        keys, mappings, UNIFORM_CONFIG if uniform else REALISTIC_CONFIG, seed
    )
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        load.write("cert_mappings", mappings)
        return load.write("inventory_records", synthetic_records)


def install_sample_inventory(
    spark: SparkSession, data_dir: str, *, count: int = 50, seed: int = 0
) -> DataFrame:
    """Write one synthetic inventory to `data_dir`, which must contain a mapping. Fail if records already exist."""
    records = sample_dataset(read_table(spark, data_dir, "cert_mappings"), count, seed)
    snapshot_cols = {
        "inventory_id": lit(1).cast("long"),
        "snapshot_ts": current_timestamp(),
    }
    records.withColumns(snapshot_cols).select(*RECORD_KEYS, *FIELDS).write.parquet(
        f"{data_dir}/inventory_records.parquet"
    )
    return read_table(spark, data_dir, "inventory_records")


def generate_records_for_keys(
    keys: DataFrame,
    mappings: DataFrame,
    config: GeneratorConfig = REALISTIC_CONFIG,
    seed: int = 0,
) -> DataFrame:
    """Generate all eleven fields for each row of `keys`. Output is deterministic for a given key and seed."""
    choices = {
        **VOCABULARY,
        "certification": certification_names(mappings),
        "roadmap_quarter": QUARTERS,
    }
    sampled_cols = {
        name: random_choice(random_uniform(keys.columns, seed, name), values)
        for name, values in choices.items()
    }
    status = weighted_choice(
        random_uniform(keys.columns, seed, "compliance_status"), config.status_weights
    )
    note = get_default_note("compliance_status", "roadmap_quarter")
    status_dependent_cols = {
        "roadmap_quarter": when(
            has_status(ON_ROADMAP), col("roadmap_quarter")
        ).otherwise(""),
        "notes": when(has_status(*config.noted_statuses), note).otherwise(""),
    }
    records = keys.withColumns(
        {**sampled_cols, "compliance_status": status}
    ).withColumns(status_dependent_cols)
    return resolve_markets(records, mappings).select(*keys.columns, *FIELDS)


def generate_records(
    mappings: DataFrame,
    count: int,
    config: GeneratorConfig = REALISTIC_CONFIG,
    seed: int = 0,
) -> DataFrame:
    """Generate `count` synthetic records, with `row_idx` starting at 0."""
    return generate_records_for_keys(
        mappings.sparkSession.range(count).toDF("row_idx"), mappings, config, seed
    )


def starter_records(mappings: DataFrame) -> DataFrame:
    """Return records for one fixed product line that holds every certification, so no dashboard panel is empty."""
    certifications = string_array(certification_names(mappings))
    fixed_values = {name: values[0] for name, values in VOCABULARY.items()}
    fixed_values |= {"compliance_status": COMPLIANT, "roadmap_quarter": "", "notes": ""}
    base_df = mappings.sparkSession.range(1).select(
        posexplode(certifications).alias("row_idx", "certification")
    )
    records = resolve_markets(
        base_df.withColumns({name: lit(value) for name, value in fixed_values.items()}),
        mappings,
    )
    return records.select(col("row_idx").cast("long"), *FIELDS)


def sample_dataset(mappings: DataFrame, count: int = 50, seed: int = 0) -> DataFrame:
    """Return the starter records followed by `count` synthetic records with uniformly sampled statuses."""
    offset_row_idx = col("row_idx") + len(certification_names(mappings))
    synthetic_records = generate_records(
        mappings, count, UNIFORM_CONFIG, seed
    ).withColumn("row_idx", offset_row_idx)
    return starter_records(mappings).unionByName(synthetic_records)
