"""Operations of a training-data pipeline: tokenising, filtering, removing copies, mixing, searching."""
