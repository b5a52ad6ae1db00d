"""End-to-end jobs that take their inputs and write results to an output directory."""
