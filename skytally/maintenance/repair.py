"""Repair stored continents and distances using the airport table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, nullif, struct, when

from skytally.functions.geo import great_circle_km, is_valid_position, position
from skytally.functions.text import extract_continent, decimal_text, parse_plain_decimal
from skytally.operators.cleaning import drop_missing
from skytally.operators.joins import lookup
from skytally.operators.snapshots import snapshots_of
from skytally.plans.indicators import compute_indicators_batched
from skytally.plans.transform import write_indicators
from skytally.schemas import (
    DESTINATION,
    DESTINATION_CONTINENT,
    DISTANCE,
    ORIGIN,
    ORIGIN_CONTINENT,
)
from skytally.session import configured
from skytally.sources.scratch import materialize
from skytally.sources.tables import SnapshotTable

# The continent that legacy extracts parsed from the time zone `N/A`.
_TRUNCATED_SENTINEL = "N"

# Counting flights needs about 25 times their Parquet size in memory, so keep input splits small.
_SMALL_SPLIT_CONF = {
    "spark.sql.files.maxRecordsPerFile": "500000",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def repair_flights(
    flights: DataFrame, airports: DataFrame, tolerance_km: float = 10
) -> DataFrame:
    """Return the corrected flights with `continent_repaired` and `distance_repaired` flags.

    Continents are derived from the airport's time zone where known. A distance is replaced by the
    great-circle distance between its airports if it is unparseable or differs by more than
    `tolerance_km`. An airport position of (0, 0) is treated as unknown. Other values are unchanged.
    """
    has_position = is_valid_position(position()) & (
        (col("latitude") != 0) | (col("longitude") != 0)
    )
    airport_attributes = struct(
        extract_continent("timezone_name").alias("continent"),
        when(has_position, position()).alias("position"),
    )
    airport_lookup = drop_missing(airports, "iata").select("iata", airport_attributes)
    enriched = lookup(flights, airport_lookup.toDF(ORIGIN, "start"), [ORIGIN])
    enriched = lookup(enriched, airport_lookup.toDF(DESTINATION, "end"), [DESTINATION])

    continents = {
        name: coalesce(f"{endpoint}.continent", nullif(name, lit(_TRUNCATED_SENTINEL)))
        for name, endpoint in (
            (ORIGIN_CONTINENT, "start"),
            (DESTINATION_CONTINENT, "end"),
        )
    }
    expected_km = great_circle_km(col("start.position"), col("end.position"))
    is_distance_invalid = coalesce(
        F.abs(parse_plain_decimal(DISTANCE) - expected_km) > tolerance_km,
        expected_km.isNotNull(),
    )
    return enriched.withColumns(
        {
            **continents,
            DISTANCE: when(
                is_distance_invalid, decimal_text(F.round(expected_km, 2))
            ).otherwise(col(DISTANCE)),
            "continent_repaired": array(*continents.values()) != array(*continents),
            "distance_repaired": is_distance_invalid,
        }
    ).drop("start", "end")


def repair_store(
    table: SnapshotTable, airports: DataFrame, indicators_dir: str
) -> DataFrame:
    """Overwrite the snapshots that need repair, and their indicators under `indicators_dir`.

    Returns the rows of those snapshots with their repair flags. Indicators are written first: a
    rerun detects the same errors until the flights are rewritten, so an interruption cannot leave
    an indicator stale.
    """
    flagged = repair_flights(table.read(), airports)
    affected_snapshots = snapshots_of(
        flagged.filter("continent_repaired OR distance_repaired")
    )
    with configured(table.spark, _SMALL_SPLIT_CONF):
        repaired = materialize(
            repair_flights(table.read_snapshots(affected_snapshots), airports)
        )
        if affected_snapshots:
            write_indicators(
                table.spark,
                compute_indicators_batched(repaired),
                indicators_dir,
                affected_snapshots,
            )
            table.copy_in(repaired)
    return repaired
