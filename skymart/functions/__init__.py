"""Column rules and aggregate building blocks shared by all operators."""
