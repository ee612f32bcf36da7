"""Data mining jobs: market basket analysis and entity resolution."""
