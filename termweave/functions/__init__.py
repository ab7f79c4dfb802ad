"""Column functions: text cleaning, JSON (variant) access, fingerprints, IRIs."""
