"""Incubation respiration: CO2 readings per jar to cumulative carbon-mineralization curves."""
