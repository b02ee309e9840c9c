"""Sources and sinks: raw scans, landing copies, stored marts and JDBC."""
