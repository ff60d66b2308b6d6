"""Sources and sinks: feed tables, message streams, captured API responses, stored tables."""
