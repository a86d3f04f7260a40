"""Writers of the project's text formats."""
