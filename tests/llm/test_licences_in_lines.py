"""Licence notices inside longer lines, and the full standard paragraphs on one line."""

from skymart.llm.licences import find_licences

MIT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),'
    " to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
    " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy'
    " of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the"
    ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
)
STORY = (
    "The committee met in the old town hall on Tuesday and talked about the new bridge over the river, which many people had asked for since the flood."
    " It was late when they agreed that the work should begin in spring, after the snow has gone and the road to the quarry is open again for heavy carts."
)


def test_notices_are_found_inside_long_lines(spark):
    short = "Licensed under the Apache License, Version 2.0."
    texts = [STORY, f"{STORY} {short}", f"{STORY} {short} {STORY}", MIT, APACHE, f"{STORY} Released under the MIT License. {STORY}"]
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["family"] for r in rows} == {1: "apache", 2: "apache", 3: "mit", 4: "apache", 5: "mit"}
