"""DataFrame -> DataFrame steps of the vault pipeline."""
