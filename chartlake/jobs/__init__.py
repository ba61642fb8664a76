"""The weekly jobs: land (bronze), lake (silver), warehouse (gold) and export."""
