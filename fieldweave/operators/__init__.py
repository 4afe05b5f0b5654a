"""DataFrame -> DataFrame steps: captures, the hierarchical fold, audits, normalisation, enhancement."""
