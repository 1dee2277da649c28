"""DataFrame -> DataFrame building blocks of the warehouse loads and reports."""
