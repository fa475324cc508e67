"""Reports on models, attack techniques, judges and the detector."""
