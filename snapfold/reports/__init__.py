"""Business metrics computed from the journal and the snapshot history."""
