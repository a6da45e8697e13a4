"""moraflow: Spark jobs for the daily data work of debt collection on telephone accounts.

The library loads the day's service-state delta and debt archives, validates them, applies keyed
updates to service lines, matches normalized debtor contact phones against service phones, restamps
contact statuses through ordered rules, and produces load reports and previous-working-day exports.

Every job is a DataFrame plan: I/O happens at the edges (``sources``, ``sinks``), the logic lives in
``operators`` and ``functions``, ``plans`` holds the runnable jobs and ``streaming`` the incremental ones.
"""

__version__ = "0.1.0"
