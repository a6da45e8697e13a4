"""Business constants of the daily load and export.

The values below are the ones the collection process runs with; every operator takes them as
overridable parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

# Debtors that are never used as a source of service phones (their own contacts may still change).
EXCLUDED_DEBTORS: tuple[int, ...] = (993623, 988348, 1244113, 1170435)


@dataclass(frozen=True)
class StatusRule:
    """One contact-status rule: services in ``states`` set ``new_status`` unless the running status
    is in ``protected``."""

    new_status: int
    states: tuple[int, ...]
    protected: tuple[int, ...]

    @property
    def flag(self) -> str:
        return f"matched_{self.new_status}"


# The ordered status rules: suspended or cut lines give 7, cancelled lines give 8 and active or
# reactivated lines give 6. Each rule sees the status left by the one before.
STATUS_RULES: tuple[StatusRule, ...] = (
    StatusRule(new_status=7, states=(20, 22, 23, 24, 25), protected=(7,)),
    StatusRule(new_status=8, states=(30,), protected=(2, 8, 10)),
    StatusRule(new_status=6, states=(10, 21), protected=(2, 3, 6)),
)

# Contact type of a phone contact.
PHONE_CONTACT_TYPE = 1

# Phone normalization: leading characters that are dropped, and the length kept after dropping one.
PHONE_PREFIXES: tuple[str, ...] = ("0", "#")
PHONE_WIDTH = 15

# Key of a service line, and of a delta row.
SERVICE_KEY: tuple[str, ...] = ("cod_sistema", "cod_cliente", "cod_cuenta", "cod_servicio")
# Text columns of the service key, compared without trailing spaces.
SERVICE_TEXT_KEY: tuple[str, ...] = ("cod_cuenta", "cod_servicio")

# Delta validation: more rejected lines than this fail the date.
MAX_REJECTED_LINES = 10
# Delta field limits.
ACCOUNT_MAX_CHARS = 10
SERVICE_MAX_CHARS = 12

# Feed templates: '$$$' stands for the run date's day and month (ddMM); position is the place in the list.
FEED_TEMPLATES = "TRAN_DEUDA_$$$.zip, MASTER_SERVICIO_DELTA_$$$.txt"
LANDING_ROOT = "landing"
DEBT_FEED_POSITION = 0
DELTA_FEED_POSITION = 1

# Daily export: the client whose previous-working-day activity is exported, and the file prefix.
EXPORT_CLIENT_ID = 15
EXPORT_FILE_PREFIX = "10_"

# Stages of a daily run, in order.
RUN_STAGES: tuple[str, ...] = (
    "check_start", "download_start", "download_end", "unzip_end",
    "debt_start", "debt_end", "service_end", "report_sent",
)
