"""Station metadata derived from readings: labels, positions, version history and aliases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.geo import has_valid_coordinates
from gaugeworks.functions.labels import strip_leading_zeros
from gaugeworks.operators.components import connected_components, add_component
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.ranks import compute_modes
from gaugeworks.schema import POSITION_COLUMNS
from gaugeworks.sources.scratch import checkpoint

STATION_LABELS = ["station_name", "department", "municipality", "hydro_zone", "entity"]
STATION_VERSION_COLUMNS = ["station_name", "entity", *POSITION_COLUMNS]


def get_station_positions(clean_df: DataFrame) -> DataFrame:
    """Return each station's most frequent valid coordinates, omitting stations with none."""
    located = clean_df.filter(
        F.col("station_code").isNotNull() & has_valid_coordinates()
    )
    return compute_modes(located, ["station_code"], POSITION_COLUMNS)


def get_most_frequent_label(clean_df: DataFrame, label: str) -> DataFrame:
    """Return the mode of column `label` per station, omitting stations where it is always null."""
    return compute_modes(
        clean_df.dropna(subset=["station_code", label]), ["station_code"], [label]
    )


def station_registry(clean_df: DataFrame) -> DataFrame:
    """Build one row per station with its most frequent labels and position.

    Readings are pre-aggregated to the few label combinations that each station uses. One
    grouping set per label then counts its values, so the readings are shuffled only once.
    """
    column_groups = [
        *([name] for name in STATION_LABELS),
        POSITION_COLUMNS,
        ["sensor_code"],
    ]
    grouping_columns = [name for columns in column_groups for name in columns]

    def summary_aggs(first_col: str, last_col: str, count_expr: Column) -> list[Column]:
        return [
            F.min(first_col).alias("first_seen"),
            F.max(last_col).alias("last_seen"),
            count_expr.alias("n"),
        ]

    value_counts = (
        clean_df.filter(F.col("station_code").isNotNull())
        .withColumns(
            {
                name: F.when(has_valid_coordinates(), F.col(name))
                for name in POSITION_COLUMNS
            }
        )
        .groupBy("station_code", *grouping_columns)
        .agg(*summary_aggs("observed_at", "observed_at", F.count("*")))
        .groupingSets(
            [["station_code", *columns] for columns in column_groups],
            "station_code",
            *grouping_columns,
        )
        .agg(
            *summary_aggs("first_seen", "last_seen", F.sum("n")),
            (F.grouping("sensor_code") == 0).alias("by_sensor"),
        )
    )

    def mode_struct(columns: list[str]) -> Column:
        return F.min(
            F.when(F.col(columns[0]).isNotNull(), F.struct(-F.col("n"), *columns))
        )

    return value_counts.groupBy("station_code").agg(
        *(mode_struct([name])[name].alias(name) for name in STATION_LABELS),
        *(mode_struct(POSITION_COLUMNS)[name].alias(name) for name in POSITION_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("sensor_code").alias("n_sensors"),
        F.sum(F.when(F.col("by_sensor"), F.col("n"))).alias("n"),
    )


def build_station_history(clean_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, operator and position.

    Each day uses its most frequent attributes, so an occasional wrong label creates no version
    and each station's window partition holds one row per day. `valid_to` is exclusive, and null
    for the current version.
    """
    complete_readings = clean_df.dropna(
        subset=["station_code", "station_name", "entity"]
    ).filter(has_valid_coordinates())
    daily_modes = compute_modes(
        complete_readings.withColumn("valid_from", F.to_date("observed_at")),
        ["station_code", "valid_from"],
        STATION_VERSION_COLUMNS,
    )
    station_window = Window.partitionBy("station_code").orderBy("valid_from")
    attributes = F.struct(*STATION_VERSION_COLUMNS)
    return (
        daily_modes.withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(station_window))
        )
        .filter("changed")
        .select(
            "station_code",
            F.row_number().over(station_window).alias("version"),
            *STATION_VERSION_COLUMNS,
            "valid_from",
            F.lead("valid_from").over(station_window).alias("valid_to"),
        )
    )


def find_station_alias_groups(readings: DataFrame) -> DataFrame:
    """Map each station code to the smallest code and the code count of its physical station.

    Codes are linked if they differ only in leading zeros, or appear with the same name at the
    same position. Each code links only to the smallest code with the same match key, which
    avoids generating all pairs.
    """
    match_keys = checkpoint(
        readings.filter(F.col("station_code").isNotNull())
        .select("station_code", _site_key().alias("site"))
        .distinct()
        .withColumn("number", _normalized_station_code())
    )

    def build_edges(join_key: str) -> DataFrame:
        min_codes = match_keys.groupBy(join_key).agg(F.min("station_code").alias("b"))
        return match_keys.join(min_codes, join_key).select(
            F.col("station_code").alias("a"), "b"
        )

    components = connected_components(build_edges("site").union(build_edges("number")))
    codes = checkpoint(
        add_component(
            match_keys.select("station_code").distinct(), "station_code", components
        )
    )
    group_sizes = codes.groupBy("component").agg(F.count("*").alias("group_size"))
    return codes.join(group_sizes, "component").select(
        "station_code", F.col("component").alias("group_code"), "group_size"
    )


def canonicalize_station_codes(readings: DataFrame) -> DataFrame:
    """Replace each station code with the smallest code of the same physical station.

    Codes are aliases if they differ only in leading zeros, or if their most frequent name and
    position match. Unlike in `find_station_alias_groups`, an occasional mislabelled row does not
    link two codes.
    """
    readings_with_code = readings.filter(F.col("station_code").isNotNull())
    site_counts = readings_with_code.groupBy(
        "station_code", _site_key().alias("site")
    ).count()
    site_counts = checkpoint(
        site_counts.withColumn("number", _normalized_station_code())
    )
    site_mode = F.min(F.when(F.col("site").isNotNull(), F.struct(-F.col("n"), "site")))
    normalized_codes = (
        site_counts.groupBy("number", "site")
        .agg(F.sum("count").alias("n"), F.min("station_code").alias("code"))
        .groupBy("number")
        .agg(site_mode["site"].alias("site"), F.min("code").alias("of_number"))
    )
    site_codes = normalized_codes.groupBy("site").agg(
        F.min("of_number").alias("of_site")
    )
    aliases = (
        site_counts.select("station_code", "number")
        .distinct()
        .join(normalized_codes.join(site_codes, "site", "left"), "number")
        .select("station_code", F.coalesce("of_site", "of_number").alias("group_code"))
        .filter(F.col("station_code") != F.col("group_code"))
    )
    joined = join_lookup(readings, aliases, ["station_code"], "left")
    canonical_code = F.coalesce("group_code", "station_code")
    return joined.withColumn("station_code", canonical_code).drop("group_code")


def _site_key() -> Column:
    """Return a struct of station name and position, or null if either is missing or invalid."""
    has_site = F.col("station_name").isNotNull() & has_valid_coordinates()
    return F.when(has_site, F.struct("station_name", *POSITION_COLUMNS))


def _normalized_station_code() -> Column:
    return strip_leading_zeros(F.concat(F.lit("0"), "station_code"))
