"""DataFrame -> DataFrame steps of the lake: bronze, silver, gold, metrics, audits and checks."""
