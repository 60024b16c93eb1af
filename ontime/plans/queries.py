"""Entry points for the analyses. Each takes a Spark session and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from ontime.plans import (
    airports,
    carriers,
    deliveries,
    movements,
    overview,
    quality,
    ranking,
    reconciliation,
    reliability,
    reports,
    revisions,
    rotations,
    routes,
    sampling,
)
from ontime.sources.tables import read_flights, read_table


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the highest mean delay among late departures."""
    return reports.top_carriers(read_flights(spark, data_dir))


def hourly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights by scheduled hour."""
    return reports.hourly_delays(read_flights(spark, data_dir))


def distance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate of short, medium and long flights."""
    return reports.distance_rate(read_flights(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes and share of each primary delay cause."""
    return reports.delay_cause_breakdown(read_flights(spark, data_dir))


def primary_delay_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause with the most delay minutes for each delayed flight."""
    return reports.primary_delay_causes(read_flights(spark, data_dir))


def carrier_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's position in the worst-carrier ranking and its plausible range given sampling error."""
    return ranking.carrier_rank_stability(read_flights(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's monthly delay rate."""
    return carriers.monthly_seasonality(read_flights(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each carrier's volume, cancellations and delays, with its peer group's delay rate."""
    return carriers.carrier_scorecard(
        read_flights(spark, data_dir), read_table(spark, data_dir, "carriers")
    )


def cause_minutes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and primary-cause delay minutes by carrier and cause."""
    return carriers.cause_minutes_by_carrier(read_flights(spark, data_dir))


def departure_arrival_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between departure and arrival delay, by carrier and distance group."""
    return carriers.departure_arrival_correlation(read_flights(spark, data_dir))


def delay_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's delay rate under different thresholds and rules for missing delays."""
    return carriers.delay_rule_sensitivity(read_flights(spark, data_dir))


def origin_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's mean departure delay."""
    return airports.origin_avg_delay(read_flights(spark, data_dir))


def origin_history_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with its origin's mean delay over prior days."""
    return airports.origin_history_avg_delay(read_flights(spark, data_dir))


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's delay rate by the number of departures scheduled around a flight."""
    return airports.departure_congestion(read_flights(spark, data_dir))


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily performance with its trailing four-week baseline."""
    return airports.airport_disruption_days(read_flights(spark, data_dir))


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by the late traffic they propagate through the network."""
    return airports.airport_delay_influence(read_flights(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each airport's departure delay."""
    return airports.approx_delay_percentiles(read_flights(spark, data_dir))


def approx_delayed_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft delayed at each airport."""
    return airports.approx_delayed_aircraft(read_flights(spark, data_dir))


def worst_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's top ten routes by total delay minutes."""
    return routes.worst_routes_per_carrier(read_flights(spark, data_dir))


def hub_pair_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay rates by origin and destination airport size and by distance."""
    return routes.hub_pair_delay_rates(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def air_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of flight times on each route."""
    return routes.air_time_profile(read_flights(spark, data_dir))


def hourly_delay_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's delay rate and mean and median delay."""
    return overview.hourly_delay_severity(read_flights(spark, data_dir))


def delay_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay totals by carrier, origin and month, with all subtotals."""
    return overview.delay_summary_cube(read_flights(spark, data_dir))


def inbound_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with the delay carried over from the aircraft's previous leg."""
    return rotations.inbound_delay_carryover(read_flights(spark, data_dir))


def delay_by_leg_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a delayed first departure propagates through an aircraft's later legs that day."""
    return rotations.delay_by_leg_of_day(read_flights(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated delays back to the originating flight and root cause."""
    return rotations.delay_chains(read_flights(spark, data_dir))


def turnaround_buffer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often an inbound delay propagates, by scheduled turnaround time."""
    return rotations.turnaround_buffer_effect(read_flights(spark, data_dir))


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each carrier's monthly cancellations, diversions and delay rate."""
    return reliability.cancellation_breakdown(read_flights(spark, data_dir))


def chronically_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight numbers that were mostly delayed or cancelled for a month or more."""
    return reliability.chronically_delayed_flights(read_flights(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes made by each carrier's corrections."""
    return revisions.correction_impact(
        read_flights(spark, data_dir), read_table(spark, data_dir, "flight_corrections")
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's movement events against its reported flights."""
    events = read_table(spark, data_dir, "flight_events")
    return reconciliation.feed_reconciliation(read_flights(spark, data_dir), events)


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute schedule padding by carrier and route, and count the late arrivals it masks."""
    return movements.schedule_padding(
        read_flights(spark, data_dir), read_table(spark, data_dir, "flight_events")
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned and missed connections by airport and carrier."""
    return movements.missed_connections(read_table(spark, data_dir, "flight_events"))


def flight_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight and failed data quality check."""
    airports_df = read_table(spark, data_dir, "airports")
    carriers_df = read_table(spark, data_dir, "carriers")
    return quality.flight_record_checks(
        read_flights(spark, data_dir), airports_df, carriers_df
    )


def dep_delay_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing departure delays of non-cancelled flights."""
    return quality.dep_delay_imputation(read_flights(spark, data_dir))


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, rejected and accepted lines of each incoming CSV file."""
    return deliveries.csv_load_audit(read_table(spark, data_dir, "flight_csv_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each incoming CSV file."""
    return deliveries.csv_schema_inference(
        read_table(spark, data_dir, "flight_csv_lines")
    )


def flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200,000 flights."""
    return sampling.flight_sample(read_flights(spark, data_dir))


def sampled_distance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance report from a 10% random sample of flights, with margins of error."""
    return sampling.sampled_distance_rate(read_flights(spark, data_dir))
