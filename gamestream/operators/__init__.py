"""DataFrame-to-DataFrame operators: each is a declarative Spark plan with no driver-side loop."""
