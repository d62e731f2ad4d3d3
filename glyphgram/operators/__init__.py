"""DataFrame -> DataFrame operators of the training workflow."""
