"""Models trained on page vectors, topic labels and relevance judgements."""
