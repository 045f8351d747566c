"""DataFrame operators: windowing, detectors, decisions and explanations."""
