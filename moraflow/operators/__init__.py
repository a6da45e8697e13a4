"""DataFrame-to-DataFrame operators of the daily load, report and export."""
