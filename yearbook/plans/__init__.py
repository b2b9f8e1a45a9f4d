"""End-to-end load pipelines composed of sources, operators and storage."""
