"""Card and account activity: velocity, decline streaks, cash flows and watchlists."""
