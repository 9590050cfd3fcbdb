"""Keep analytical tables in step with a feed of changed rows, on Spark."""
