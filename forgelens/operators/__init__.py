"""Generic distributed operators, independent of the pull request and commit domain models."""
