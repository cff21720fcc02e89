"""Carbon/nitrogen analyser exports: measurements, run quality checks and concentrations."""
