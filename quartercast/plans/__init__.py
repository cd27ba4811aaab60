"""End-to-end batch jobs that wire sources, operators and sinks together."""
