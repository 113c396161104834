"""DataFrame -> DataFrame steps, composed with ``DataFrame.transform`` by the jobs in ``plans``."""
