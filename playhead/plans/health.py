"""Jobs that raise alerts and report on the health of devices and collectors."""

from pyspark.sql import DataFrame, SparkSession

from playhead.operators import alerts, health
from playhead.operators.alerts import DEFAULT_ALERT_RULES, AlertRules
from playhead.sources.landed import read_landed
from playhead.sources.loads import LandedTable
from playhead.sources.outbox import AlertOutbox
from playhead.sources.warehouse import Warehouse


def device_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: AlertRules = DEFAULT_ALERT_RULES,
) -> DataFrame:
    """Append alerts for repeatedly failing devices to the outbox, and return the outbox.

    By default, the third consecutive failure triggers an alert, followed by at most one per hour. Streak and
    cooldown state persists across runs.
    """
    warehouse = Warehouse(spark, work_dir)
    outbox = AlertOutbox(warehouse, rules)
    outbox.take_in(LandedTable(warehouse, data_dir, "poll_outcomes").load())
    return outbox.alerts.read()


def script_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append one alert per crashed job to the outbox, and return the outbox.

    These failures are rare and serious, so their alerts are never throttled.
    """
    warehouse = Warehouse(spark, work_dir)
    outbox = warehouse.table("script_alerts")
    batch = LandedTable(warehouse, data_dir, "script_errors").load()
    outbox.append(alerts.script_alerts(batch.unseen_by(outbox)), batch.mark)
    return outbox.read()


def alert_messages(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Format every device and job alert as a message ready for delivery."""
    device_alerts_df = alerts.device_alerts(
        alerts.build_incident_log(_read_poll_outcomes(spark, data_dir), rules=rules)
    )
    return alerts.alert_messages(
        device_alerts_df,
        alerts.script_alerts(read_landed(spark, data_dir, "script_errors")),
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's running count of consecutive failures.

    Alerts are based on this count, which resets to zero on success.
    """
    outcomes = _read_poll_outcomes(spark, data_dir).drop("error")
    return alerts.with_failure_streaks(outcomes).select(
        *outcomes.columns, "consecutive_failures"
    )


def alert_state(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """List devices that are currently failing or have ever triggered an alert."""
    outcomes = _read_poll_outcomes(spark, data_dir).drop("error")
    return alerts.alert_state(alerts.build_incident_log(outcomes, rules=rules))


def device_outages(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Summarize each failure streak that reached the alert threshold.

    An outage has no alert if the cooldown suppressed it, and no recovery time while it is ongoing.
    """
    return alerts.device_outages(
        alerts.build_incident_log(_read_poll_outcomes(spark, data_dir), rules=rules),
        rules,
    )


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each device's daily availability by its successful polls and polling gaps."""
    return health.device_availability(_read_poll_outcomes(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common error signatures across devices and jobs.

    Messages share a signature if their first lines match, ignoring numbers and ASCII case.
    """
    script_errors = read_landed(spark, data_dir, "script_errors")
    return health.error_signatures(_read_poll_outcomes(spark, data_dir), script_errors)


def _read_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "poll_outcomes")
