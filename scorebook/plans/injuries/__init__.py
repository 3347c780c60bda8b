"""Keep the injury table in sync with the reports published by the source."""
