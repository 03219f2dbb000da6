"""Data quality profiling of the inputs and data-driven address cleansing."""
