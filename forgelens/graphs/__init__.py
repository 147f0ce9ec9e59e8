"""Graph jobs: identity resolution, commit ancestry and collaboration analysis."""
