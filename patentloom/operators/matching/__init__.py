"""Entity resolution: find ids that refer to the same company or person."""
