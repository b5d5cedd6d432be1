"""Fixed column contracts shared by the feature, model and report jobs."""

# The 34 model features in training order; the saved model depends on it.
FEATURE_COLUMNS = [
    "rsi_14", "rsi_21", "macd", "macd_signal", "macd_hist",
    "bb_lower", "bb_middle", "bb_upper", "bb_width",
    "sma_20", "sma_50", "ema_12", "ema_26", "sma_cross", "price_above_bb",
    "price_momentum_5d", "price_momentum_10d", "price_momentum_20d", "volume_momentum_5d",
    "volatility_20d", "volatility_ratio", "high_low_range", "close_to_high_ratio",
    "volume_ratio_20d", "atr_14", "adx", "stochastic_k", "stochastic_d",
    "vwap_distance", "obv_ratio",
    "market_return", "sector_return", "vix_level", "relative_strength",
]

INT_FEATURES = {"sma_cross", "price_above_bb"}

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]

# Label settings of the training panel: 14 bars ahead, +/-3% dead zone.
FORWARD_DAYS = 14
DEAD_ZONE = 0.03
