"""Entity resolution: reconciling lists of facilities or diagnoses with a master catalog."""
