"""Data processing for chat agents: question answering and answer evaluation."""
