"""End-to-end batch loads, composed of operators and a sink. Each runs eagerly when called."""
