"""Jobs for delivering objects to the target: batching, retries and failure recovery."""
