"""Default parameters of the standard reports."""

WORD = "the"                      # the watched word of timeline and map reports
RANGE_START = "2025-06-13 23:45"  # timeline reports: a range crossing midnight, both ends included
RANGE_END = "2025-06-14 00:15"
SECOND_WORD = "you"               # the second timeline merged with the first
SECOND_START = "2025-06-14 00:00"
SECOND_END = "2025-06-14 00:30"
MAP_MINUTE = "2025-06-14 00:00"   # map reports: one minute
SEARCH_TERM = "#"                 # the producer's search
SEARCH_LANG = "en"
SEARCH_SINCE = "2025-06-13 22:00:00"
VENUE_SLOTS = (3, 7)              # place slots whose cells narrow a timeline
COARSE_PRECISION = 6
FINE_PRECISION = 16
ZOOM = 10
VIEW_SLOT = 7                     # the map section on screen: centred on this place, zoomed in
VIEW_ZOOM = 15
WITHDRAWN_AUTHOR = "1402917730011234817"  # the account whose words are taken out of the kept counts
LATENESS = "3 hours"              # lateness limit of the watermarked window counts; messages are up to 2 hours late
SHORT_LATENESS = "10 minutes"     # a limit that late messages do exceed
SECOND_DAY = "2025-06-14 00:00:00"  # when the second part of the log arrives
KEPT_START = "2025-06-13 23:00"   # the range asked of the kept store
KEPT_END = "2025-06-14 01:00"
