"""End-to-end jobs: graph loads and the catalogue of runnable audit queries."""
