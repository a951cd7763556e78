"""Models trained on hand-labelled documents."""
