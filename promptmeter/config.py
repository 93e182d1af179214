"""Constants shared by the whole library."""

# Message bodies are "<prefix><kind>", for example "code_agent.api_request".
BODY_PREFIX = "code_agent."

# The five event kinds the dashboard reads; other kinds are kept but not split out.
USER_PROMPT = "user_prompt"
API_REQUEST = "api_request"
API_ERROR = "api_error"
TOOL_DECISION = "tool_decision"
TOOL_RESULT = "tool_result"
KINDS = (USER_PROMPT, API_REQUEST, API_ERROR, TOOL_DECISION, TOOL_RESULT)

# Dashboard defaults.
TOP_TOOLS = 15
TOP_USERS = 20
TOP_ERROR_MESSAGES = 15
PROMPT_LENGTH_LIMIT = 5000
PROMPT_BIN_WIDTH = 100
FORECAST_HORIZON = 7
FORECAST_MIN_POINTS = 4
GAP_MINUTES = 30

# Plain-language meaning of API error status codes, as shown on the errors tab.
STATUS_MEANINGS = {
    "undefined": "Network / timeout",
    "429": "Rate limit exceeded",
    "400": "Bad request",
    "500": "Server error",
    "401": "Auth failure",
}

# Envelope fields written by the exporter (the log subscription's wire format).
EXPORT_OWNER = "000011112222"
EXPORT_LOG_GROUP = "/code-agent/telemetry"
EXPORT_LOG_STREAM = "export"
EXPORT_MESSAGE_TYPE = "DATA_MESSAGE"
MAX_EVENTS_PER_BATCH = 10
