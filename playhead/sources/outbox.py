"""The device alert outbox, and the state that tracks streaks and cooldowns across loads."""

from pyspark.sql import DataFrame

from playhead.operators import alerts
from playhead.operators.alerts import DEFAULT_ALERT_RULES, AlertRules
from playhead.sources.keyed_table import BucketedTable
from playhead.sources.loads import Load
from playhead.sources.tables import CommitMarkers
from playhead.sources.warehouse import Warehouse


class AlertOutbox:
    """An outbox table consumed by a downstream mailer or pager. An alert counts as sent once it is written."""

    def __init__(
        self, warehouse: Warehouse, rules: AlertRules = DEFAULT_ALERT_RULES
    ) -> None:
        self.alerts = warehouse.table("device_alerts")
        self.state = BucketedTable(warehouse, "alert_state")
        self.rules = rules

    def take_in(self, load: Load) -> None:
        """Ingest a load's new outcomes, first replaying any whose alerts an interrupted run already sent."""
        for pending_load in (
            [load.as_far_as(self.alerts), load] if self.alerts.exists else [load]
        ):
            self.apply(pending_load.unseen_by(self.state.table), pending_load.mark)

    def apply(self, outcomes: DataFrame, markers: CommitMarkers) -> None:
        """Process new outcomes, treating them as later than all previously processed ones.

        The state is committed last, so a retry after a partial failure derives the same alerts from the same state.
        """
        if self.state.table.has(markers):
            return
        buckets = self.state.buckets_of(outcomes)
        previous_state = self.state.read(buckets)
        incident_log = alerts.build_incident_log(outcomes, previous_state, self.rules)
        self.alerts.append(alerts.device_alerts(incident_log), markers)
        self.state.replace(
            alerts.alert_state(incident_log, previous_state), buckets, markers
        )
