"""Web pages made up for training, with their main text marked.

``data-main`` on an element marks it and all inside as main text, and
``data-main="no"`` takes a part out again. Ten pages are written out; short
ones follow for every usual name of a content element and of what surrounds it.
"""

_MENU = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
_LONG = "The river rose for three days before the wardens opened the upper gates, and by then most of the lower meadow stood under water. Nobody had expected the old wall to hold, but it did."
_NEXT = "In the morning the ferry crossed twice, carrying bread, lamps and a letter from the council. It asked every household to keep a watch at night until the water fell again."
_SIDE = "Read also: ten gardens worth a visit this spring, chosen by our readers and ready to print."
_TITLE = "How the upper gates were opened on the third day of rain"
_MIDDLE = "The wardens met at noon and chose to wait for one more hour."

_WRITTEN_PAGES = [
    f'<html><head><title>x</title></head><body><nav><ul><li><a href="/1">Rain</a></li><li><a href="/2">Gates</a></li></ul></nav><div class="ad">{_MIDDLE}</div><article data-main><h1>{_TITLE}</h1><p><b>{_TITLE}<br><p>{_MIDDLE}</p><p>So they did.</p>'
    f"<p>{_LONG}</p><p>{_MIDDLE}</p></article><footer>&copy; {_MIDDLE}</footer></body></html>",
    f'<body><header><p>{_MIDDLE}</p></header><main data-main><article><h1>{_TITLE}</h1><h2>Rain</h2><p>{_MIDDLE}</p><p>{_TITLE}</p><p>No.</p></article></main><aside><p>{_MIDDLE}</p><p>{_LONG}</p></aside><footer><div>{_TITLE}</div><p>{_NEXT}</p></footer></body>',
    f'<body><div class="ad"><p>{_LONG}</p></div><div class="main" data-main><h1>Rain</h1><p>{_MIDDLE}</p><h3>Gates</h3><p>{_TITLE}</p></div><div class="comments"><p>{_MIDDLE}</p><p>{_LONG}</p></div></body>',
    f'<html><head><title>x</title></head><body><nav><ul><li>{_MENU}</li><li><a href="/b">Sport</a></li></ul></nav><div class="ad">Buy two lamps and get a third one free until Sunday.</div>'
    f"<article data-main><h1>High water</h1><p>{_LONG}<p>{_NEXT}</p><p>It held.</p><ul><li>Bread</li><li>Lamps</li></ul></article><footer>&copy; River News &middot; All the news of the valley since the great flood.</footer></body></html>",
    f'<body><header class="site-header"><h1>River News</h1><p>Daily paper of the valley</p></header><main data-main><h2>High water</h2><p>{_LONG}</p><blockquote><p>{_NEXT}</p></blockquote>'
    f'<aside data-main="no"><h3>More</h3><p>{_SIDE}</p></aside><p>Short end.</p></main><section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>{_NEXT} I was there and saw it all.</p></div></section><footer><p>{_SIDE}</p></footer></body>',
    f'<body><div id="menu" class="menu">{_MENU}</div><div class="cookie notice banner"><p>We use cookies to make this site work and to count visits. Read our policy.</p></div><div id="content" class="content" data-main><h1>High water</h1><div>{_LONG}</div><div>{_NEXT}</div>'
    f'<table><tr><td>Monday</td><td>2 m</td></tr><tr><td>Tuesday</td><td>3 m</td></tr></table></div><div id="sidebar" class="sidebar widget"><p>{_SIDE}</p></div><div id="footer" class="footer">Imprint and contact of the paper</div></body>',
    f'<body><div class="navbar">{_MENU}</div><div class="post entry" data-main><h1>High water</h1><div class="post-body entry-content"><p>{_LONG}</p><p>{_NEXT}</p><pre>gate 1 open\ngate 2 shut</pre></div><div class="share social" data-main="no">{_MENU}</div>'
    f'<form data-main="no"><p>Sign up for our letter and never miss a flood again.</p></form></div><div class="related"><h3>Related</h3><ul><li><a href="/1">Ten gardens worth a visit</a></li></ul></div><div class="comments" id="disqus"><ol><li><p>{_LONG} So it was.</p></li></ol></div></body>',
    f'<body><div role="navigation">{_MENU}</div><section class="article story text" data-main><header><h1>High water</h1></header><p>{_NEXT}</p><figure><figcaption>The wall at noon</figcaption></figure><p>{_LONG}</p><dl><dt>Gate</dt><dd>A door for water</dd></dl></section>'
    f'<aside class="advert promo"><p>{_SIDE}</p></aside><div class="newsletter subscribe"><p>Get the news of the valley by mail every morning, free of charge.</p></div><div role="contentinfo">All rights reserved by the paper and its authors.</div></body>',
    f"<body><h1 data-main>High water</h1><p data-main>{_LONG}</p><p data-main>{_NEXT}</p><p data-main>The end.</p></body>",
    f'<body><div class="breadcrumb breadcrumbs">{_MENU}</div><article data-main><div><h2>Gates</h2><p>{_NEXT}</p></div><div><p>Yes.</p><p>{_LONG}</p></div><footer data-main="no"><p>Filed under floods by our own reporter</p></footer><nav data-main="no">{_MENU}</nav>'
    f'<div class="ads sponsored" data-main="no"><p>{_SIDE}</p></div><section class="reader comments responses" data-main="no"><article class="comment"><p>{_NEXT}</p></article></section></article><div class="alert notice"><p>This site will be closed for repairs on Sunday from noon to four.</p></div></body>',
]

# Usual class names of elements that hold the article, and of those that do not.
CONTENT_NAMES = "content post article story entry main text body".split()
OTHER_NAMES = (
    "advertisement ad ads advert promo sponsored banner sidebar widget menu navbar breadcrumb header footer cookie notice alert "
    "newsletter subscribe share social related more-stories recommended comments responses disqus"
).split()

_LINK = '<a href="/7">%s</a>'
_BODIES = [
    f"<p>{_MIDDLE}</p>",
    f"<p>{_LONG}</p>",
    f"<p>{_MIDDLE} {_TITLE}.</p><p>{_MIDDLE} So they did.</p>",
    f"<h2>{_LINK % _TITLE}</h2><p>{_NEXT}</p><p>{_LINK % _MIDDLE}</p><ul><li>{_LINK % 'Gates'}</li><li>{_LINK % 'The lower meadow'}</li></ul>",
    f"<h1>{_TITLE}</h1><div>{_MIDDLE}</div><p>{_LINK % _MIDDLE}</p>",
    _MIDDLE,
]
_OTHERS = [f"<p>{_SIDE}</p>", _MIDDLE, f"<h3>More</h3><article><h2>{_TITLE}</h2><p>{_LONG}</p></article>", f"<ul><li>{_LINK % _TITLE}</li></ul><p>{_NEXT}</p>"]


def _short_pages() -> list[str]:
    """Each other name once inside and once beside the content, with every kind of content element in turn."""
    holders = [(f'div class="{name}"', "div") for name in CONTENT_NAMES] + [("article", "article"), ("main", "main"), ('section id="content"', "section")]
    pages = []
    for k in range(2 * len(OTHER_NAMES)):
        start, end = holders[k % len(holders)]
        body = _BODIES[k % len(_BODIES)]
        other = f'<div class="{OTHER_NAMES[k % len(OTHER_NAMES)]}" data-main="no">{_OTHERS[k // 2 % len(_OTHERS)]}</div>'
        within, beside = (other, "") if k < len(OTHER_NAMES) else ("", other)
        menu = f"<nav>{_MENU}</nav>" if k % 3 else ""
        pages.append(f"<body>{menu}<{start} data-main>{body}{within}</{end}>{beside}</body>")
    return pages


LABELLED_PAGES = [*_WRITTEN_PAGES, *_short_pages()]
