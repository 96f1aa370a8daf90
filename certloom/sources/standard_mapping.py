"""A default mapping of widely used certifications, for teams without their own mapping table."""

from pyspark.sql import DataFrame, SparkSession

from certloom.sources.tables import SCHEMAS

# Maps each certification to (region, category, subcategory). Entries are in sheet column order.
STANDARD_MARKETS = {
    "SOC 2": ("Global", "", ""),
    "SOC 1": ("Global", "", ""),
    "ISO 27001": ("Global", "", ""),
    "ISO 27017": ("Global", "", ""),
    "ISO 27018": ("Global", "", ""),
    "ISO 9001": ("Global", "", ""),
    "ISO 42001": ("Global", "", ""),
    "PCI": ("Global", "", ""),
    "CSA Star - level 1": ("Global", "", ""),
    "CSA Star - level 2": ("Global", "", ""),
    "HIPAA": ("AMER", "US Commercial", "Healthcare"),
    "FedRAMP Moderate": ("AMER", "USPS", "US Government & Defense"),
    "FedRAMP High": ("AMER", "USPS", "US Government & Defense"),
    "DoD IL5": ("AMER", "USPS", "US Government & Defense"),
    "GovRAMP": ("AMER", "USPS", "SLED"),
    "TX-RAMP": ("AMER", "USPS", "SLED"),
    "NIAP / Common Criteria": ("AMER", "USPS", "On-prem"),
    "ISMAP (Japan)": ("APJC", "", ""),
    "IRAP (Australia)": ("APJC", "", ""),
    "TISAX": ("EMEA", "", ""),
    "Italian ACN QC1": ("EMEA", "", ""),
    "Italian ACN QC2": ("EMEA", "", ""),
    "UAE DESC": ("EMEA", "", ""),
    "Spain CPSTIC": ("EMEA", "", ""),
    "FIPS 140-2": ("Global", "Technical Requirements", ""),
    "FIPS 140-3": ("Global", "Technical Requirements", ""),
    "IPv6": ("Global", "Technical Requirements", ""),
    "TLS 1.3": ("Global", "Technical Requirements", ""),
}


def standard_mapping(spark: SparkSession) -> DataFrame:
    """Return the standard certifications as a DataFrame with the `cert_mappings` schema."""
    rows = [
        (name, sort_order, *market)
        for sort_order, (name, market) in enumerate(STANDARD_MARKETS.items())
    ]
    return spark.createDataFrame(rows, SCHEMAS["cert_mappings"])


def install_standard_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard mapping to `data_dir`, failing if a mapping already exists."""
    mapping_df = standard_mapping(spark)
    mapping_df.coalesce(1).write.parquet(f"{data_dir}/cert_mappings.parquet")
    return mapping_df
