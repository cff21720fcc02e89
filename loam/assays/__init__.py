"""Per-assay derivations: moisture, carbonate and organic carbon, size fractions, extraction, biomass, exchange."""
