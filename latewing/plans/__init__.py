"""The flight-delay jobs: configuration and the wiring of operators into reports."""
