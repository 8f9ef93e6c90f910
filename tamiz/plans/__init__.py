"""The jobs of the cancer screening study. Each takes a session and the folder of input tables."""
