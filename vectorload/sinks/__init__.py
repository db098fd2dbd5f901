"""Sinks that write objects to a target: clients, the send loop and the Spark stage that runs it."""
