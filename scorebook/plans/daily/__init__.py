"""The daily pipeline, which orchestrates the loads and audits."""
